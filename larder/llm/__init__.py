"""Training-data operators: archives, search, tokens, near copies, quality, packing."""
