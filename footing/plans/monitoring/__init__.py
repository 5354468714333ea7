"""Health monitoring for the topics and the jobs that consume them."""
