"""Jobs that export tables as files for other systems and promote collections between stores."""
