"""Table maintenance: corrections, merges, time travel and publishing."""
