"""Answer free-text business questions using only certified measures, subject to each user's permissions."""
