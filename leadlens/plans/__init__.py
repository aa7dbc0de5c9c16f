"""The report transformations, one module per area (funnel, coverage, ads, scorecard, team,
deals, overview, quality, risk) plus the refresh jobs and their documents."""
