"""Time series and statistics derived from the bars for research."""
