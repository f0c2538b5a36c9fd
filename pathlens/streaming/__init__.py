"""Hit-log streams: landing files as they arrive and keeping funnels current."""
