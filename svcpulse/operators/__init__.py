"""DataFrame -> DataFrame operators: reports, cleaning, dedupe, synthesis, fits."""
