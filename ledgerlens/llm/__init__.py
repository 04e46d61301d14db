"""Training-data operators: deduplication, decontamination, filtering, token counts and packing."""
