"""DataFrame operators: staging, dimension, fact, quality, reports, graphs,
sketches and export rules."""
