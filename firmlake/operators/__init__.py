"""Generic DataFrame operators with no company- or partner-specific logic."""
