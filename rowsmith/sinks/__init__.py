"""Writers: tab-separated exports, line files, SequenceFiles and stored tables."""
