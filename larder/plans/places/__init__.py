"""Places, geocoding and supplier coverage."""
