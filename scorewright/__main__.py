from scorewright.jobs import main

main()
