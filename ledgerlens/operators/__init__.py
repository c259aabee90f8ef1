"""Generic distributed operators used by the analyses."""
