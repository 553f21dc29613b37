"""Named jobs: each reads the event tables under a folder and returns its result DataFrame."""
