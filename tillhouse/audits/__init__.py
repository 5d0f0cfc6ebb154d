"""Cross-layer audits that detect rows and changes silently dropped by the nightly run."""
