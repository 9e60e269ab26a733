"""Jobs take DataFrames and an output directory, write their outputs and return the main one, read back from storage."""
