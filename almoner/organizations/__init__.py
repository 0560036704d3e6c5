"""Analysis of the external organizations that the institution's constituents support."""
