"""Training set construction: source mixing and token sequence packing."""
