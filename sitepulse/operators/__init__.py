"""Generic DataFrame transforms, independent of any one table."""
