"""Input readers and parsers that convert untrusted text into typed rows."""
