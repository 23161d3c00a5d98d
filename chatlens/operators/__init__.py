"""DataFrame -> DataFrame operators: matching, rollups, reports, dictionary, audits."""
