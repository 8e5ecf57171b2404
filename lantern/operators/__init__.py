"""DataFrame-to-DataFrame transforms shared by the batch queries and the streams."""
