"""Reading the input folder and publishing tables and messages."""
