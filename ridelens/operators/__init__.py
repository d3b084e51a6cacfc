"""DataFrame-to-DataFrame operators of the batch, speed and serving layers."""
