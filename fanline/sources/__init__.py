"""Input tables with declared schemas, message envelopes and the periodic clock."""
