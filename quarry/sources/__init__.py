"""Table loaders, text-line parsers and sinks."""
