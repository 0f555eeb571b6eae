"""DataFrame-to-DataFrame operators: cleaning, profiling, audits and reports."""
