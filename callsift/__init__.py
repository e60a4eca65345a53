"""Extract academic calls for papers from an archive of captured web pages using Spark."""
