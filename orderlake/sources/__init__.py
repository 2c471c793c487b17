"""Reading the given tables and the stored layers, and writing layer partitions."""
