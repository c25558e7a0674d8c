"""Transform raw readings and device reports into cleaned minute, hourly and daily tiers."""
