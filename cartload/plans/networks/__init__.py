"""Graph jobs: reporting hierarchies, referential integrity, market basket analysis and account similarity."""
