"""DataFrame-to-DataFrame operators: sessionizing, attribution, funnels, checks, reports."""
