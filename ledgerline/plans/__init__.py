"""Jobs over a tables folder, the contract report and its writers, display formats, landing and maintenance."""
