"""Five-man lineups, as reported by the provider and as reconstructed from substitutions."""
