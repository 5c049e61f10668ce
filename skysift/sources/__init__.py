"""Input table readers, raw file decoders and job output writers."""
