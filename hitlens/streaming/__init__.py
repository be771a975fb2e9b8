"""Structured Streaming jobs: each keeps a lake table current as rows arrive and can
stop and resume from its checkpoint without losing or repeating rows."""
