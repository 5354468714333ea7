SELECT key, value FROM graph_records
