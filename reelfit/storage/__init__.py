"""Storage for result bundles, restartable stages and intermediate tables."""
