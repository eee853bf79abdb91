"""Generic DataFrame-to-DataFrame operators for any layer or point table."""
