"""Models trained on historical bookings and sales to improve planning estimates."""
