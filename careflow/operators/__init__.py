"""DataFrame-to-DataFrame operators of the clinical workflow."""
