"""The catalogue of known faults and tools for injecting them into a copy of a clean event log."""
