"""Read the extracts and delivered files, and prepare them for the checks."""
