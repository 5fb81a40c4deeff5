"""sources of tillroll."""
