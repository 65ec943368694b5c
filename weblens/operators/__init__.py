"""DataFrame-to-DataFrame operators: layers, reports and analyses."""
