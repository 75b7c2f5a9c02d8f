"""Transform converted rows into replayed hands, the event fact table and its dimensions."""
