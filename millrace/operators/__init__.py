"""DataFrame-to-DataFrame transforms, independent of sources and sinks."""
