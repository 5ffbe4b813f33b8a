"""Treatment effect estimation from observational data using matching and weighting, with diagnostics."""
