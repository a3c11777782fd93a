"""NumPy helpers that tasks apply to one bounded piece of data: an image block or a batch of patches."""
