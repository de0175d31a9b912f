"""DataFrame-to-DataFrame operators: cleaning, reports, sampling, generation."""
