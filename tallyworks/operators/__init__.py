"""Generic DataFrame operators, independent of any specific business table."""
