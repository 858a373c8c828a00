"""Output sinks. Every sink tolerates a replay of the same micro-batch."""
