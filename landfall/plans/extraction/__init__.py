"""Jobs that decode landed API and website responses into tables and compute the fetch backlog."""
