"""Named jobs: each reads the tables under a folder and returns one report."""
