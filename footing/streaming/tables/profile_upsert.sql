SELECT email, customerName, phone, birthDay, birthYear, saved_at FROM current_profiles
