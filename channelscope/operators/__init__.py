"""Generic DataFrame operators that take column names as arguments and contain no sales channel logic."""
