"""plans of tillroll."""
