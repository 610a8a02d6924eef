"""Training-data preparation for language models: near-duplicates, filters, formatting, mixing,
packing and token files, as operators over document tables and the jobs that apply them."""
