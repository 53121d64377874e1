"""Fleet-, site- and unit-level reports on the published star schema."""
