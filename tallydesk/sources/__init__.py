"""Input tables and the entities that jobs read from them: downloads, polls, entries and races."""
