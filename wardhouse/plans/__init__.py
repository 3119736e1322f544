"""Load plans from staging to dimension, fact and summary tables, with their audit and control metadata."""
