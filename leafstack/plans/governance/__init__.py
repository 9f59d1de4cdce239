"""Data governance jobs: validation, audit signatures, masking and retention."""
