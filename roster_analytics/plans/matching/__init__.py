"""Entity resolution for spelling variants of candidate, party and district names."""
