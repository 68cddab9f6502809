"""Table dependencies of the weekly run, and the jobs that publish and repair its tables."""
