"""Generic DataFrame-to-DataFrame operators, independent of the purchasing domain."""
