"""Jobs that train models on the bars and save them for reuse."""
