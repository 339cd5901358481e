"""Ready-made jobs: retail, trading, vitals, turbines, catalogue, posts, beer sales."""
