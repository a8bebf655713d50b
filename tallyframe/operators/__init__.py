"""DataFrame -> DataFrame operators over cells, reshaping, ids, checks, graphs and pages."""
